"""Typed readers, stream sources and the medallion table store."""
