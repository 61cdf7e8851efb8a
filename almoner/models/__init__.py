"""Training, selection and scoring of the donation response and amount models."""
