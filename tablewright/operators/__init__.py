"""DataFrame operators: transforms, merges, change sets, id ranges and sketches."""
