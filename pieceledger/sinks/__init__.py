"""Writers to stores outside the Parquet table folder."""
