"""Monthly sales and inventory feeds for a retail chain's suppliers, built and delivered on Spark."""

__version__ = "0.1.0"
