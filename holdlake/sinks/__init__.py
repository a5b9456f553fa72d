"""Writers: partition overwrite, full overwrite, append logs and catalog registration."""
