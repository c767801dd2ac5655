"""Publishing, validation, balance calculation and analytics for account movements."""
