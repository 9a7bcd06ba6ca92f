"""DataFrame -> DataFrame operators over the landed, silver and gold layers."""
