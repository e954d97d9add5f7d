"""DataFrame -> DataFrame operators over raw quotes and the price panel."""
