"""Models trained on warehouse data with Spark. Like the marts, they are extensions."""
