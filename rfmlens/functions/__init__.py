"""Column-level building blocks: parsing, exact rounding and labelling rules."""

from rfmlens.functions import labels, parse, rounding

__all__ = ["labels", "parse", "rounding"]
