"""DataFrame-to-DataFrame operators.  They read no files and write none."""
