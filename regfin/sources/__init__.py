"""Sources and sinks: register tables, CSV extracts, layers, filings, pages."""
