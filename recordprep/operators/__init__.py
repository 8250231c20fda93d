"""DataFrame-to-DataFrame transforms, chained with ``DataFrame.transform``."""
