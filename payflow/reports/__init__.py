"""Reports implemented as DataFrame transformations, independent of named sources and sinks."""
