"""Jobs on stored tables and named reports over a folder of input tables."""
