"""Build, validate, export and publish the registry feed."""
