"""Named queries and the whole workflow, composed from the operators."""
