"""Reusable DataFrame operators: conformance, numbering, reshaping, validation and
OLAP helpers.  They know nothing about countries; the plans compose them."""
