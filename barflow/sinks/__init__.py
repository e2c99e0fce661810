"""Writers: sorted tables, append-only tables, CSV, JDBC and fan-out to several sinks."""
