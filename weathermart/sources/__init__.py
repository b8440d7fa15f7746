"""Storage I/O: schemas, file formats, scratch space and sinks."""
