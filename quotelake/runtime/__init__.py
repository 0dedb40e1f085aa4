"""What every job needs from its surroundings: a session, folders, scratch space and tasks."""
