"""DataFrame -> DataFrame operators; each works on batch data and, where noted, streams."""
