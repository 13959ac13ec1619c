"""Writers and their corresponding readers. None of them overwrites or deletes existing data."""
