"""DataFrame -> DataFrame steps that compose with ``df.transform``."""
