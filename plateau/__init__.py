"""Restaurant sales, loyalty and messaging marts and reports on Spark."""
