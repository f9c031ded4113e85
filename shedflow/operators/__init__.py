"""DataFrame-to-DataFrame transformations. They do not depend on table locations or publish output."""
