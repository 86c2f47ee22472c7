"""Keep tables current from batches of new, late and corrected rows instead of rebuilding them."""
