-- @base
SELECT * FROM aliases
