"""Output writers. A writer only overwrites or deletes data that it created in the same run."""
