"""Feature encoders and supervised models. Fitted state is saved as a single artifact."""
