"""Built-in Spark column expressions for workshop data."""

from servicebay.functions import expressions

__all__ = ["expressions"]
