"""DataFrame operators. Each declares its required columns and passes other columns through."""
