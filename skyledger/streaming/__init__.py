"""Jobs that keep tables current as input files keep landing."""
