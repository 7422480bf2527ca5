"""Gold marts, dashboard views and metric views."""
