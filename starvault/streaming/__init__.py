"""Continuous loads with Structured Streaming: the sales fact, invoice-line vault tables,
and customer satellite history."""
