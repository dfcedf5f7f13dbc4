"""Generic DataFrame -> DataFrame operators; they know nothing about players, actors or hosts."""
