"""Reading raw tables and landed files; writing result tables and exports."""
