"""Country-warehouse jobs composed from the operators: ingestion, warehouse build,
reports, source audits, validation, chart datasets and refresh."""
