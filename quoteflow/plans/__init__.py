"""Jobs: operators wired to their inputs and outputs."""
