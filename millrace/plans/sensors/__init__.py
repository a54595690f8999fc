"""Temperature sensor pipelines: window statistics, heating bills and device health from raw readings."""
