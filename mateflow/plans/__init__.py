"""Jobs: named entry points over a folder of farm tables, composing sources and operators."""
