"""Sources and sinks: input tables, CSV datasets, published reports, JSON documents."""
