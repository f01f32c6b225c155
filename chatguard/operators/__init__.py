"""DataFrame operators: labelling, scoring, statistics, chunking, sketches."""
