"""strata: a Spark-native country-indicator warehouse.

It turns raw quality-of-life survey lines, wide GDP workbook rows and a population
XML feed into a validated star schema (three dimensions and one fact), and answers
the warehouse's OLAP reports and chart datasets over it.  Every step is a lazy
Spark DataFrame plan; scalar cleaning rules are Column expressions that stay inside
whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
