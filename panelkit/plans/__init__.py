"""Jobs that compose operators and the layer store: the refresh and its incremental forms."""
