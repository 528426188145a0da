"""Log and text analytics on Spark: typed parsing of raw delivered lines, keyed
aggregates, de-identification, connected components and streaming updates."""
