"""DataFrame-to-DataFrame operators for text, classes and point sets."""
