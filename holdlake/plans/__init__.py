"""Jobs (I/O at the edges) and the named queries built from them."""
