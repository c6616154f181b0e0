"""Reports and dashboards built from the star schema or directly from the raw extract."""
