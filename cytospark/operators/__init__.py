"""DataFrame-to-DataFrame operators; each chains with ``DataFrame.transform``."""
