"""DataFrame operators of the procedure and attendance syncs."""
