"""The sales warehouse: model, cleansing, star schema, reports, checks and jobs."""
