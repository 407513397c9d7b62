"""The eleven data models that transform raw snapshot logs and LLM responses into the audit and accuracy tables."""
