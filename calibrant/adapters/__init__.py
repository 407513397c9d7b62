"""Built-in PDF decoders and model clients. Any callable with the same signature can replace them."""
