"""Business reports over the stored transactions."""
