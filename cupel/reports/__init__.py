"""Read-only analyses of the silver applications and of the trips."""
