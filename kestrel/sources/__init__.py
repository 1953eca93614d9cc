"""Table loaders, file formats and sinks."""
