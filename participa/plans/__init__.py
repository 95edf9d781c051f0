"""Jobs over a folder of source tables and over the stored repository."""
