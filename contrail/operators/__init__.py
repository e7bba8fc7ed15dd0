"""DataFrame -> DataFrame operators; other columns pass through unchanged."""
