"""Jobs for loyalty member data and the calendar tables covering their sign-up dates."""
