"""Reading and writing the warehouse's tables and landing files."""
