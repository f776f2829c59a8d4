"""Landing readers, generic record readers and one parser per landing."""
