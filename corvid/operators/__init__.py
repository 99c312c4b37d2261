"""DataFrame -> DataFrame building blocks. Every operator is lazy and returns a DataFrame; the caller
decides when to run, write or collect."""
