"""Writers: CSV reports and catalog tables, plus table management."""
