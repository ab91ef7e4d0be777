"""Reading and writing the warehouse's tables, lake files and images."""
