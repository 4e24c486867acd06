"""Air sensor pipeline: build hourly PM2.5 series and forecasts from raw documents."""
