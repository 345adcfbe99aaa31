"""Fitted models: valuations, a price index, demand forecasts, shop clusters and owner matching."""
