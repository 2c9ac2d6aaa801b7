"""Jobs: reports, maintenance batches and loads built from the operators."""
